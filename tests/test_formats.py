"""Property-based tests of the text formats against Python's csv, json and datetime modules."""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timezone

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, col, lit, transform

from loadlens.functions import formats, messages
from loadlens.functions.dimensions import dims_key, sorted_dims

# Each example is a whole batch, since a Spark job per value would be slow.
few_batches = settings(max_examples=4, deadline=None, derandomize=True, database=None)
tricky_text = st.text(alphabet='a ,;="[]{}:é🚀\r\n\u2028\x85\\', max_size=6)


def batches(elements):
    return st.lists(elements, min_size=40, max_size=60)


def evaluate_expression(spark, expression, **columns) -> list:
    df = spark.createDataFrame(pa.table(columns))
    return df.select(expression).toArrow().column(0).to_pylist()


@few_batches
@given(batches(st.lists(tricky_text, min_size=2, max_size=4)))
def test_csv_matches_python_writer_and_round_trips(spark, records):
    def to_csv_line(record: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    lines = [to_csv_line(record) for record in records]
    format_expr = array_join(transform("record", formats.csv_field), ",")
    assert evaluate_expression(spark, format_expr, record=records) == lines
    parse_expr = transform(formats.split_csv(col("line")), formats.unquote_csv)
    assert evaluate_expression(spark, parse_expr, line=lines) == records


@few_batches
@given(
    batches(
        st.tuples(st.datetimes(datetime(1960, 1, 1), datetime(2100, 1, 1)), tricky_text)
    )
)
def test_log_lines_match_python_formatting_and_round_trip(spark, events):
    times = [time.replace(tzinfo=timezone.utc) for time, _ in events]
    texts = [message.rstrip("\n") for _, message in events]
    lines = [
        f"[{time.isoformat()}] [s] {text}" for (time, _), text in zip(events, texts)
    ]
    format_expr = formats.format_log_line(col("time"), lit("s"), col("message"))
    assert (
        evaluate_expression(
            spark, format_expr, time=times, message=[text for _, text in events]
        )
        == lines
    )
    assert evaluate_expression(
        spark, formats.parse_log_line(col("line")), line=lines
    ) == [
        {"ts": time, "log_stream": "s", "text": text}
        for time, text in zip(times, texts)
    ]


@few_batches
@given(
    batches(st.tuples(st.one_of(tricky_text, st.integers(), st.none()), tricky_text))
)
def test_extracts_fields_only_from_valid_json_objects(spark, cases):
    def parse_with_python(text: str) -> str | None:
        try:
            value = json.loads(text)["Key"]
        except ValueError:
            return None
        return value if isinstance(value, str) else None

    # Synthetic messages: complete objects, every truncation, and objects with trailing text.
    full_texts = [
        json.dumps({"Key": value, "More": [{"a": 1}]}) + suffix
        for value, suffix in cases
    ]
    texts = [text[:end] for text in full_texts for end in range(len(text) + 1)]
    field = messages.parse_json_object(col("text"), Key=messages.json_string)["Key"]
    assert evaluate_expression(spark, field, text=texts) == [
        parse_with_python(text) for text in texts
    ]


@few_batches
@given(batches(st.dictionaries(*[st.text("a;=\\", max_size=2)] * 2, max_size=2)))
def test_series_keys_are_equal_iff_dimensions_are_equal(spark, maps):
    both_orders = [list(pairs.items())[::step] for pairs in maps for step in (1, -1)]
    dimensions = pa.array(both_orders, pa.map_(pa.string(), pa.string()))
    keys = evaluate_expression(
        spark, dims_key(sorted_dims(col("dimensions"))), dimensions=dimensions
    )
    dimension_sets = [frozenset(pairs) for pairs in both_orders]
    assert (
        len(set(keys))
        == len(set(dimension_sets))
        == len(set(zip(keys, dimension_sets)))
    )
