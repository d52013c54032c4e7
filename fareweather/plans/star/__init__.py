"""Building, storing and querying the star schema."""
