"""Test JSON handling against Python's json module, using synthetic and often malformed documents."""

import json
import random

import pytest
from pyspark.sql import functions as F

from jobtide.functions import json_text, open_json
from jobtide.plans import chunks, cleanse, pages
from jobtide.schemas import POSTING_SCHEMA
from tests.support import (
    make_chunk_file,
    evaluate_column_function,
    make_chunk_files_df,
    page,
    make_pages_df,
    collect_sorted_rows,
)

SCALARS = [
    *["0", "-0", "12", "12.0", "1.50", "200000407.0", "1e3", "-2.5E-7", "9" * 25],
    *[
        "true",
        "false",
        "null",
        '""',
        '":"',
        '"12"',
        '"12:"',
        '"true"',
        '"{}"',
        '"[1, 2.0]"',
    ],
    *['"a\\"b: 1"', '"\\\\"', '"Cần 🔥"', '"\\u1ea7\\n"'],
]
FIELD_NAMES = [
    "subject",
    "min_salary",
    "timestamp_iso",
    "ads",
    "a.b",
    ":",
    "7",
    "",
    "items",
    "rejected",
]


class NumberLiteral(str):
    """The original source text of a JSON number."""


def reference_parse_json(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=NumberLiteral,
            parse_float=NumberLiteral,
            parse_constant=reject_constant,
            object_pairs_hook=lambda pairs: dict(reversed(pairs)),
        )
    except ValueError:
        return None


def random_json_value(
    rng: random.Random, depth: int, value_type: str | None = None
) -> str:
    value_type = value_type or rng.choice("ssssoa" if depth else "s")
    if value_type == "s":
        return rng.choice(SCALARS)
    items = [random_json_value(rng, depth - 1) for _ in range(rng.randrange(5))]
    if value_type == "a":
        return f"[{', '.join(items)}]"
    names = rng.sample(FIELD_NAMES, len(items))
    return (
        "{" + ",".join(f'"{name}" : {item}' for name, item in zip(names, items)) + "}"
    )


@pytest.fixture(scope="module")
def documents() -> list[str]:
    rng = random.Random(1)
    texts = ["", "{1:2}", '{"a":NaN}', "{}{}", '{"a":1,"a":2}', "{},{}"]
    for _ in range(1500):
        text = random_json_value(rng, 3, rng.choice("oooas"))
        if rng.random() < 0.3:
            objects = ",".join(random_json_value(rng, 2, "o") for _ in range(3))
            text = (
                rng.choice(['{"ads":[%s]}', "[%s]", '{"ads":[%s,"{}",1,null]}'])
                % objects
            )
        offset = rng.randrange(len(text) + 1)
        noise = rng.choice(["", *'"\\{}[],:0.e- \t'])
        texts += [
            text,
            text[:offset],
            text[:offset] + noise + text[offset + rng.randrange(2) :],
        ]
    return texts


def as_json_list(objects):
    return F.transform(objects, open_json.object_as_json)


def assert_same_json(text: str | None, expected) -> None:
    """Assert that the parsed JSON matches `expected` in values, types and number formatting."""

    def tag_with_types(value):
        if isinstance(value, dict):
            return {name: tag_with_types(item) for name, item in value.items()}
        return (
            list(map(tag_with_types, value))
            if isinstance(value, list)
            else (type(value), value)
        )

    assert tag_with_types(text and reference_parse_json(text)) == tag_with_types(
        expected
    )


def test_fixed_schema_parsing_accepts_only_single_valid_objects(spark, documents):
    parsed = evaluate_column_function(
        spark, lambda text: json_text.parse_document(text, POSTING_SCHEMA), documents
    )
    for text, row in zip(documents, parsed):
        assert (row is not None) == isinstance(reference_parse_json(text), dict), text


def test_schemaless_objects_round_trip(spark, documents):
    serialized = evaluate_column_function(
        spark,
        lambda text: open_json.object_as_json(open_json.parse_object(text)),
        documents,
    )
    for text, result in zip(documents, serialized):
        value = reference_parse_json(text)
        assert_same_json(result, value if isinstance(value, dict) else None)


def test_parse_object_array_requires_all_items_to_be_objects(spark, documents):
    serialized = evaluate_column_function(
        spark, lambda t: as_json_list(open_json.parse_object_array(t)), documents
    )
    for text, result in zip(documents, serialized):
        value = reference_parse_json(text)
        is_valid = isinstance(value, list) and all(
            isinstance(item, dict) for item in value
        )
        array_json = None if result is None else f"[{','.join(result)}]"
        assert_same_json(array_json, value if is_valid else None)


def test_nested_array_parsing_skips_non_object_items(spark, documents):
    serialized = evaluate_column_function(
        spark,
        lambda text: as_json_list(open_json.parse_objects_under(text, "ads")),
        documents,
    )
    for text, result in zip(documents, serialized):
        value = reference_parse_json(text)
        assert (result is not None) == isinstance(value, dict), text
        if result is not None:
            items = value["ads"] if isinstance(value.get("ads"), list) else []
            assert_same_json(
                f"[{','.join(result)}]", [i for i in items if isinstance(i, dict)]
            )


def test_rejects_json_injection_into_parser_wrapper(spark):
    suffixes = [
        ",null]}",
        ",null]} junk",
        ',null],"x":[1',
        ',null],"items":[{}',
        ',"text":{}',
    ]
    suffixes += ["}}", '},"x":{"text":{}', ',"x":null}} junk']
    suffixes += [',"x":null},"y":{"z":1', ',"x":{"y":1']
    messages = ['{"list_id":"7"}' + suffix for suffix in suffixes]
    assert set(evaluate_column_function(spark, cleanse.fault, messages)) == {
        "malformed"
    }
    pages_df = make_pages_df(
        spark, [page(1, 1, '{"ads":[]}' + suffix) for suffix in suffixes]
    )
    assert set(collect_sorted_rows(pages.parse_pages(pages_df), "ads")) == {(None,)}
    files_df = make_chunk_files_df(
        spark,
        [
            make_chunk_file(1, "jobs_1.json", '[{"a":1}]' + suffix)
            for suffix in suffixes
        ],
    )
    assert set(collect_sorted_rows(chunks.parse_json_files(files_df), "objects")) == {
        (None,)
    }


def test_nested_value_with_emoji_preserves_key_order(spark):
    nested = ['{"z":"🔥","a":1}', '{"z":"\\\\uD83D\\\\uDD25\\\\🔥\\"\\n","🌙":[1.50]}']

    def extract_member_text(text):
        return open_json.as_text(
            open_json.get_member(open_json.parse_object(text), "v")
        )

    assert (
        evaluate_column_function(
            spark, extract_member_text, ['{"v":%s}' % text for text in nested]
        )
        == nested
    )


def test_members_preserve_json_type_and_text(spark):
    cases = {
        "12": ("integer", "12", 12),
        '"12"': ("string", "12", None),
        '"12:"': ("string", "12:", None),
        "200000407.0": ("decimal", "200000407.0", None),
        "1e3": ("decimal", "1e3", None),
        "9" * 25: ("integer", "9" * 25, None),
        "true": ("boolean", "true", None),
        '"true"': ("string", "true", None),
        "null": ("null", None, None),
        '[1.50, "x"]': ("array", '[1.50,"x"]', None),
        '{"a": ":"}': ("object", '{"a":":"}', None),
    }

    def describe_member(text):
        value = open_json.get_member(open_json.parse_object(text), "a.b")
        return F.struct(
            open_json.kind(value),
            open_json.as_text(value),
            open_json.as_number(value, "long"),
        )

    results = evaluate_column_function(
        spark, describe_member, ['{"a.b": %s}' % literal for literal in cases]
    )
    assert list(map(tuple, results)) == list(cases.values())


def test_duplicate_keys_are_deduplicated_without_error(spark):
    def describe_object(text):
        members = open_json.parse_object(text)
        return F.struct(
            open_json.as_text_map(members), open_json.profile_fields(members)
        )

    ((text_map, field_profile),) = evaluate_column_function(
        spark, describe_object, ['{"a": 1, "a": "x"}']
    )
    assert (text_map, field_profile) == ({"a": "1"}, [("a", "integer"), None])


def test_merge_objects_handles_empty_object(spark):
    first = F.lit('{"a":"}"}')
    merged = evaluate_column_function(
        spark, lambda other: json_text.merge_objects(first, other), ["{}", '{"{":1}']
    )
    assert merged == ['{"a":"}"}', '{"a":"}","{":1}']


def test_parse_pages_returns_same_ads_with_and_without_arrow(spark, documents):
    values = [*SCALARS, "01", "-", "1.", "-01", "1e", "9" * 18, "9" * 19, *documents]
    bodies = [
        None,
        "",
        *documents,
        *(f'{{"ads":[{{"a":{value}}}]}}' for value in values),
    ]
    pages_df = make_pages_df(
        spark, [page(1, page_number, body) for page_number, body in enumerate(bodies)]
    )
    row_results, arrow_results = (
        collect_sorted_rows(
            pages.parse_pages(pages_df, with_arrow).select("page", F.to_json("ads"))
        )
        for with_arrow in (False, True)
    )
    assert arrow_results == row_results
