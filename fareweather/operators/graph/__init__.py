"""Graph algorithms implemented as iterative joins over an edge table (``src``, ``dst``).

Each algorithm runs until convergence. State is checkpointed to shared storage between iterations,
which keeps query plans short and limits recomputation after an executor failure to one iteration.
"""
