"""Tests for template-based line deduplication. The log lines and names in them are synthetic."""

import random
from collections import defaultdict
from itertools import combinations

from fareweather.llm.line_templates import TemplateTree, dedup_lines
from fareweather.operators import joins
from tests.compare import assert_rows, create_df
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    collect_by_id,
    create_texts_df,
    generate_text,
    split_words,
)


def reference_line_variants(line):
    """Yield the masked tokens unless all are variables, and the raw tokens if most are variables."""
    tokens = tuple(split_words(line))
    masked = tuple(
        None if set(token) & set("0123456789@/=") else token for token in tokens
    )
    if any(masked):
        yield masked
    if sum(map(bool, masked)) < 0.4 * len(tokens):
        yield tokens


def reference_templates(tokens):
    """Yield the exact template, then those that wildcard the first two tokens or two fifths of the rest."""
    yield tokens
    suffix_length = max(len(tokens) - 2, 0)
    segments = [
        set(range(2 + suffix_length * n // 5, 2 + suffix_length * (n + 1) // 5))
        for n in range(5)
    ]
    for wildcard_positions in (
        {0, 1},
        *(left | right for left, right in combinations(segments, 2)),
    ):
        template = tuple(
            False if i in wildcard_positions else token
            for i, token in enumerate(tokens)
        )
        if sum(map(bool, template)) >= 4:
            yield template


def reference_dedup(texts):
    docs_by_template = defaultdict(set)
    docs_by_line = defaultdict(set)
    leaves = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in text.split("\n"):
            docs_by_line[tuple(split_words(line))].add(doc_id)
            for tokens in reference_line_variants(line):
                leaves[len(tokens), tokens[:2]].add(tokens)
                for template in reference_templates(tokens):
                    docs_by_template[template].add(doc_id)

    def is_template_duplicate(template, doc_id):
        doc_ids = docs_by_template[template]
        return (
            len(doc_ids) > 1
            and len(doc_ids) * sum(map(bool, template)) >= 12
            and min(doc_ids) != doc_id
        )

    def is_near_duplicate(tokens, doc_id):
        doc_ids = set(docs_by_template[tokens])
        max_constants = 0
        for candidate in leaves[len(tokens), tokens[:2]] - {tokens}:
            matching_tokens = [
                left for left, right in zip(tokens, candidate) if left == right
            ]
            if (
                5 * len(matching_tokens) >= 4 * len(tokens)
                and sum(map(bool, matching_tokens)) >= 4
            ):
                doc_ids |= docs_by_template[candidate]
                max_constants = max(max_constants, sum(map(bool, matching_tokens)))
        return (
            len(doc_ids) > 1
            and len(doc_ids) * max_constants >= 12
            and min(doc_ids) != doc_id
        )

    def should_drop(line, doc_id):
        return any(
            is_near_duplicate(tokens, doc_id)
            or any(
                is_template_duplicate(template, doc_id)
                for template in reference_templates(tokens)
            )
            for tokens in reference_line_variants(line)
        )

    def dedup_document(doc_id, text):
        lines = text.split("\n")
        dropped_lines = {line for line in lines if should_drop(line, doc_id)}
        seen_lines = {
            line
            for line in lines
            if min(docs_by_line[tuple(split_words(line))]) < doc_id
        }
        duplicate_lines = [
            line
            for line in lines
            if split_words(line) and line in dropped_lines | seen_lines
        ]
        if 2 * len(split_words(" ".join(duplicate_lines))) >= len(split_words(text)):
            dropped_lines = duplicate_lines
        return "\n".join(line for line in lines if line not in dropped_lines)

    return [dedup_document(doc_id, text) for doc_id, text in enumerate(texts)]


def test_templates_replace_variable_tokens_with_wildcards(spark):
    sessions = [("ann", "oak"), ("bob", "elm"), ("cyd", "fir")]
    texts = [
        f"{generate_text(n)}\nSession opened for {user} from host {host}\nPage {n} was last edited on {n}/7"
        for n, (user, host) in enumerate(sessions)
    ]
    result_df = dedup_lines(create_texts_df(spark, texts), explain=True)
    assert collect_by_id(result_df, "text") == [
        texts[0],
        generate_text(1),
        generate_text(2),
    ]
    assert collect_by_id(result_df, "dropped_lines") == [[], [1, 2], [1, 2]]
    assert collect_by_id(result_df, "templates")[2] == [
        "Session opened for <*> from host <*>",
        "Page <*> was last edited on <*>",
    ]
    drop_all_df = dedup_lines(create_texts_df(spark, texts), keep_first=False)
    assert collect_by_id(drop_all_df, "text") == [generate_text(n) for n in range(3)]


def test_lines_differing_only_in_prefix_match_wildcard_branch(spark):
    names = ["Ann", "Bob", "Cyd"]
    unique_texts = [
        f"{name} waved goodbye\n{generate_text(n)}" for n, name in enumerate(names)
    ]
    texts = [
        f"{name} Roe logged in from room{n} today\n{unique_texts[n]}"
        for n, name in enumerate(names)
    ]
    result_df = dedup_lines(create_texts_df(spark, texts), explain=True)
    assert collect_by_id(result_df, "text") == [texts[0], *unique_texts[1:]]
    assert (
        collect_by_id(result_df, "templates")[1:]
        == [["<*> <*> logged in from <*> today"]] * 2
    )
    literal_df = dedup_lines(
        create_texts_df(spark, texts), TemplateTree(open_stretches=0)
    )
    assert collect_by_id(literal_df, "text") == texts


def test_random_lines_match_reference_with_and_without_broadcast(
    spark, setting, monkeypatch
):
    rng = random.Random(3)

    def generate_line():
        tokens = rng.choices([*"aaabcdéf", "7", "x=1"], k=rng.randrange(14))
        return rng.choice(" \t").join(tokens)

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(9))) for _ in range(400)
    ]
    expected = reference_dedup(texts)
    assert 50 < sum(before != after for before, after in zip(texts, expected)) < 350
    assert collect_by_id(dedup_lines(create_texts_df(spark, texts)), "text") == expected
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert collect_by_id(dedup_lines(create_texts_df(spark, texts)), "text") == expected


def test_short_lines_need_higher_document_frequency_and_in_document_repeats_are_ignored(
    spark,
):
    texts = [f"Yes.\nRead more\n{generate_text(n)}" for n in range(6)] + [
        f"{generate_text(9)}\n" * 20
    ]
    actual = collect_by_id(dedup_lines(create_texts_df(spark, texts)), "text")
    assert actual == [
        texts[0],
        *(f"Yes.\n{generate_text(n)}" for n in range(1, 6)),
        texts[6],
    ]
    lenient_df = dedup_lines(
        create_texts_df(spark, texts), TemplateTree(min_documents=7)
    )
    assert collect_by_id(lenient_df, "text") == texts


def test_removes_short_lines_from_duplicate_documents(spark):
    original = f"Dear all,\n{generate_text(1)}\nYes.\n{generate_text(2)}"
    short_text = "Thank you\nSee you soon"
    unique_texts = [f"Yes.\n{generate_text(3)}", "Room 12", "Room 14"]
    texts = [
        original,
        short_text,
        *unique_texts,
        original,
        short_text,
        f"{original}\nMy own words",
    ]
    actual = collect_by_id(dedup_lines(create_texts_df(spark, texts)), "text")
    assert actual == [original, short_text, *unique_texts, "", "", "My own words"]


def replace_tokens(line, positions, replacement):
    return " ".join(
        replacement if i in positions else token for i, token in enumerate(line.split())
    )


def test_matches_near_duplicates_with_differences_in_every_segment(spark):
    line = generate_text(1, 100)
    three_positions = {5, 50, 95}
    every_fifth_position = {*range(3, 100, 5)}
    texts = [
        line,
        replace_tokens(line, three_positions, "x"),
        replace_tokens(line, every_fifth_position, "y"),
    ]
    texts += [replace_tokens(line, every_fifth_position | {4}, "z")]
    result_df = dedup_lines(create_texts_df(spark, texts), explain=True)
    assert collect_by_id(result_df, "text") == [line, "", "", texts[3]]
    assert collect_by_id(result_df, "templates")[1:3] == [
        [replace_tokens(line, positions, "<*>")]
        for positions in (three_positions, every_fifth_position)
    ]
    drop_all_df = dedup_lines(create_texts_df(spark, texts), keep_first=False)
    assert collect_by_id(drop_all_df, "text") == ["", "", "", texts[3]]


def test_lines_dissimilar_to_first_in_leaf_match_reference(spark):
    rng = random.Random(5)
    texts = ["so then " + " ".join(rng.choices("ab", k=22)) for _ in range(300)]
    expected = reference_dedup(texts)
    assert 50 < expected.count("") < 250
    assert collect_by_id(dedup_lines(create_texts_df(spark, texts)), "text") == expected


def test_masks_mostly_variable_lines_but_not_numeric_only_lines(spark):
    # The log lines and IP addresses are synthetic test data.
    logs = [
        f"2024-01-0{n} 12:00:0{n} INFO 10.0.0.{n} GET /a/{n} 200 51{n}"
        for n in range(1, 7)
    ]
    unique_texts = [
        f"{n} {n + 1} {n + 2} {n + 3}\n{generate_text(n)}" for n in range(8)
    ]
    logs += [f"2024-02-0{n} 09:00:0{n} WARN 10.0.0.9 PUT /b/3 500 17" for n in (1, 2)]
    texts = [f"{log}\n{body}" for log, body in zip(logs, unique_texts)]
    result_df = dedup_lines(create_texts_df(spark, texts), explain=True)
    assert collect_by_id(result_df, "text") == [
        texts[0],
        *unique_texts[1:6],
        texts[6],
        unique_texts[7],
    ]
    templates = collect_by_id(result_df, "templates")
    assert templates[5] == ["<*> <*> INFO <*> GET <*> <*> <*>"]
    assert templates[7] == ["<*> <*> WARN 10.0.0.9 PUT /b/3 500 17"]


def test_handles_edge_case_rows_and_colliding_columns(spark):
    long_text = "\n".join(generate_text(n, 8) for n in range(20_000))
    shared_line = generate_text(1, 30_000)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, shared_line),
        *[(22, generate_text(2))] * 2,
    ]
    changed = [
        (None, f"{shared_line}\nmine"),
        (30, f"{long_text}\nend"),
        (30, f"start\n\n{shared_line}"),
    ]
    changed += [(31, shared_line)]
    docs_df = corpus.with_colliding_columns(
        create_df(spark, TEXT_SCHEMA, unchanged + changed), "templates", "dropped"
    )
    result_df = dedup_lines(docs_df, explain=True)
    corpus.assert_colliding_columns_preserved(result_df)
    deduped = [(None, "mine"), (30, "end"), (30, "start\n"), (31, "")]
    assert_rows(result_df.select("doc_id", "text"), unchanged + deduped)


def test_handles_empty_input_and_null_or_empty_text(spark):
    assert dedup_lines(create_texts_df(spark, []), explain=True).collect() == []
    assert collect_by_id(dedup_lines(create_texts_df(spark, [None, ""])), "text") == [
        None,
        "",
    ]
