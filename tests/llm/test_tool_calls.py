"""Tool calls made up for the tests: linked, ordered, checked and serialised."""

from __future__ import annotations

from wideprep.llm.tool_calls import linked_calls

PARAMETERS = [("find", "q", "string", True), ("find", "n", "integer", False)]


def linked(spark, calls, results):
    frame = linked_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, parent_id string, turn long, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        spark.createDataFrame(PARAMETERS, "name string, parameter string, type string, required boolean"),
    )
    return {(r.conv_id, r.call_id): r for r in frame.collect()}


def test_chain_depth_arguments_and_canonical_json(spark):
    calls = [(1, f"c{i}", f"c{i - 1}" if i else None, 2 * i, "find", '{"q": "x", "n": 1}') for i in range(20)]
    found = linked(spark, calls, [(1, f"c{i}", 2 * i + 1, "r") for i in range(20)])
    assert [found[1, f"c{i}"].depth for i in range(20)] == list(range(20))
    assert all(r.valid for r in found.values())
    assert found[1, "c0"].json == '{"arguments":{"n":1,"q":"x"},"id":"c0","name":"find","result":"r"}'


def test_problems_are_named_and_nothing_is_lost(spark):
    calls = [
        (1, "a", "b", 1, "find", '{"q":"x"}'),
        (1, "b", "a", 2, "find", '{"q":"x"}'),
        (2, "a", "gone", 1, "find", '{"q":3,"z":1}'),
        (2, "d", None, 5, "other", "oops"),
        (2, "d", None, 6, "find", '{"q":"x"}'),
        (3, None, None, 1, "find", "[1]"),
    ]
    found = linked(spark, calls, [(1, "a", 2, "r"), (1, "b", 3, "r"), (2, "d", 4, "r"), (9, "q", 1, "r")])
    assert found[1, "a"].problems == ["cycle"] and found[1, "a"].depth is None
    assert found[2, "a"].problems == ["no result", "unknown parent", "q is not string", "unexpected z"]
    assert found[2, "d"].problems == ["repeated call", "result before the call", "unknown tool"]
    assert found[3, None].problems == ["no identifier", "no result", "arguments are not an object"]
    assert found[9, "q"].problems == ["result without a call"]
    assert len(found) == 6


def test_equal_numbers_are_written_alike(spark):
    forms = {
        "100": ["100", "1e2", "100.0", "1.00E+2", "1000e-1"],
        "-0.0125": ["-0.0125", "-1.25e-2", "-0.01250"],
        "0": ["0", "-0.0", "0e5"],
        "9007199254740993": ["9007199254740993"],
        "120000000000": ["1.2e11", "120000000000"],
        "0.00000012": ["1.2e-7", "0.00000012"],
    }
    calls = [(1, f"{want} {i}", None, i, "find", f'{{"n":{x},"q":"1e2 \\" 1.0 {i}"}}') for want, all_forms in forms.items() for i, x in enumerate(all_forms)]
    for (_, key), row in linked(spark, calls, []).items():
        want, i = key.split()
        assert f'{{"n":{want},"q":"1e2 \\" 1.0 {i}"}}' in row.json, key
        assert ("n is not integer" in row.problems) == ("." in want), key


def test_empty_tables(spark):
    assert linked(spark, [], []) == {}
