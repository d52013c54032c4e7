"""Tests for secret detection and guess cost estimation. All passwords, tokens and keys are fake."""

import random
import re
from hashlib import sha256
from string import ascii_letters, digits

import pytest

from fareweather.llm import queries
from fareweather.llm.guess_cost import GuessCostEstimator
from fareweather.llm.secret_scan import scan_secrets
from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_texts_df,
    generate_text,
)

HEX = "9f3a6c01d47be85207c1fa9d63e4b08a"
ACCESS = "AKIA" + "MADEUP7Q" * 2


@pytest.mark.parametrize(
    ("value", "segments"),
    [
        ("P@ssw0rd", ["word P@ssw0rd"]),
        ("Summer2019", ["word Summer", "date 2019"]),
        ("31.12.1987dragon", ["date 31.12.1987", "word dragon"]),
        ("zxcvfr456789", ["walk zxcvfr456789"]),
        ("k9Xk9Xk9Xk9Xabcdef", ["repeat k9Xk9Xk9Xk9X", "sequence abcdef"]),
        ("monkeyJ7#vaaaaaaaa", ["word monkey", "brute_force J7#v", "repeat aaaaaaaa"]),
        ("", []),
    ],
)
def test_finds_minimum_cost_segmentation(value, segments):
    bits, actual_segments = GuessCostEstimator().cheapest(value)
    assert [
        f"{segment.pattern} {value[segment.start : segment.end]}"
        for segment in actual_segments
    ] == segments
    assert bits == pytest.approx(sum(segment.bits + 2 for segment in actual_segments))


def test_dictionary_and_brute_force_segmentation_is_optimal():
    estimator = GuessCostEstimator(["mop", "mopz", "zuk", "ukal", "alb", "pzukalb"])
    rng = random.Random(5)
    for _ in range(200):
        value = "".join(rng.sample(["mop", "zuk", "alb", "x", "q"], rng.randint(1, 5)))
        split_costs = (
            estimator.cheapest(value[:split_index])[0]
            + estimator.cheapest(value[split_index:])[0]
            for split_index in range(len(value))
        )
        assert estimator.cheapest(value)[0] == pytest.approx(min(split_costs))


def test_classifies_context_matches_by_guess_cost(spark):
    cases = {
        "pwd: 'x7!Qm2#vLp9$'": [("strong", "x7!Qm2#vLp9$")],
        "😀 My password is Summer2019.": [("weak", "Summer2019")],
        "postgres://app:qwerty123@db.test/x": [("weak", "qwerty123")],
        "run --passphrase hT5$kw0Zr!e now": [("strong", "hT5$kw0Zr!e")],
        f'Token = "{HEX}"': [
            ("assign", f'Token = "{HEX}'),
            ("hex", HEX),
            ("strong", HEX),
        ],
        f"id {ACCESS}.": [("access", ACCESS)],
        "password=your_password_here": [("assign", "password=your_password_here")],
        "pwd = ********; pwd=${DB_PASS}; pwd = os.getenv('X'); the password is encrypted": [],
    }
    actual = collect_by_id(scan_secrets(create_texts_df(spark, list(cases))), "secrets")
    for (text, expected), spans in zip(cases.items(), actual, strict=True):
        assert [
            (span["kind"], text[span["start"] : span["end"]]) for span in spans
        ] == expected
    assert (
        actual[1][0]["segments"] == ["word", "date"] and actual[1][0]["guess_bits"] < 20
    )


def test_handles_edge_case_texts_and_colliding_columns(spark):
    random_password = "".join(
        random.Random(6).choices(ascii_letters + digits, k=60_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 80_000)} {ACCESS}",
        f"pwd={random_password}",
        "pwd=" + "zb1" * 30_000,
    ]
    docs_df = corpus.with_colliding_columns(create_texts_df(spark, texts), "SECRETS")
    scanned_df = scan_secrets(docs_df.union(docs_df))
    corpus.assert_colliding_columns_preserved(scanned_df)
    span_ends = [
        [(span["kind"], span["end"]) for span in spans]
        for spans in collect_by_id(scanned_df, "secrets")
    ]
    expected = [
        [(kind, len(text))]
        for kind, text in zip(["access", "strong", "weak"], texts[-3:])
    ]
    assert span_ends[::2] == span_ends[1::2] == [[]] * len(EDGE_CASE_TEXTS) + expected
    assert scan_secrets(create_texts_df(spark, [])).collect() == []


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    cases = {
        "😀 API_KEY: abcdef": (1, 0, 0, "assign:2:17"),
        f'token = "{HEX}" {ACCESS}': (1, 1, 1, "assign:0:41,hex:9:41,access:43:63"),
        "password = abcde": (0, 0, 0, ""),
    }
    create_texts_df(spark, list(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.document_secrets(spark, str(tmp_path))
    expected = [
        (doc_id, *counts, sha256(joined_spans.encode()).hexdigest())
        for doc_id, (*counts, joined_spans) in enumerate(cases.values())
    ]
    assert_rows(report_df.select(report_df.columns[:5]), expected)


def test_report_matches_reference_regexes(spark, tmp_path):
    key_pattern = "password|passwd|secret|token|api_?key"
    detection_rules = {
        "assign": (
            f"""(?ai)({key_pattern})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }

    def reference_scan(text):
        spans = sorted(
            (match.start(), order, kind, match.end())
            for order, (kind, (pattern, group, min_length)) in enumerate(
                detection_rules.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        joined_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        return (
            *(joined_spans.count(kind) for kind in detection_rules),
            sha256(joined_spans.encode()).hexdigest(),
        )

    rng = random.Random(7)
    parts = ["token", "TOKEN:", "to\u212aen=", "api_key", " ", "=", ":", '"', "é", "\n"]
    parts += ["abc", "AKIA", HEX[:12], ACCESS[4:12], ACCESS]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(parts, k=14)) for _ in range(1500)]
    create_texts_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.document_secrets(spark, str(tmp_path))
    expected = [(doc_id, *reference_scan(text)) for doc_id, text in enumerate(texts)]
    assert_rows(report_df.select(report_df.columns[:5]), expected)
