"""Column types found from values, against a direct reading of the same rules."""

import re
from datetime import date, datetime
from dimsmith.sinks.typed_tables import column_types


def fits(kind, text):
    try:
        if kind == "BIGINT":
            return bool(re.fullmatch("0|-?[1-9][0-9]*", text)) and -2**63 <= int(text) < 2**63
        if kind == "BOOLEAN":
            return text in ("true", "false")
        form, shape = {"DATE": ("%Y-%m-%d", "9999-99-99"), "TIMESTAMP": ("%Y-%m-%d %H:%M:%S", "9999-99-99 99:99:99")}[kind]
        return re.sub("[0-9]", "9", text) == shape and bool(datetime.strptime(text, form))
    except ValueError:
        return False


def type_of(texts):
    if not texts:
        return "STRING"
    if all(fits("BIGINT", t) for t in texts):
        return "BIGINT"
    numbers = [re.fullmatch(r"-?(0|[1-9][0-9]*)(?:\.([0-9]+))?", t) for t in texts]
    if all(numbers):
        after = max(len(m[2] or "") for m in numbers)
        if (precision := after + max(len(m[1]) for m in numbers)) <= 38:
            return f"DECIMAL({precision},{after})"
    return next((k for k in ("BOOLEAN", "DATE", "TIMESTAMP") if all(fits(k, t) for t in texts)), "STRING")


COLUMNS = [
    ["0", "-5", "9223372036854775807"], ["9223372036854775808"], ["007"], ["1e3", "5"], [" 5"], ["5\n"], ["-0"], ["12.50", "-1234.5", "7"], ["0.5"],
    ["1" * 38], ["1" * 38, "0.1"], ["5."], [".5"], ["+5"], ["true", "false"], ["True"], ["true", "1"], ["2024-02-29", "1999-12-31"], ["2023-02-29"],
    ["2024-2-9"], ["2024-02-29 23:59:59"], ["2024-02-29 24:00:00"], ["2024-02-29 00:00:00", "2024-02-29"], ["2024-01-01\n"], ["\u0665"], [None, "3"],
]


def test_types_hold_all_values(spark):
    rows = [("t", str(i), f"c{i}", v, 1) for i, column in enumerate(COLUMNS) for v in column] + [("t", "1", "none", None, 1)]
    cells = spark.createDataFrame(rows, "sink_table STRING, pk STRING, column_name STRING, cell_value STRING, set_seq BIGINT").repartition(3)
    assert {r.column_name: r.column_type for r in column_types(cells).collect()} == {
        f"c{i}": type_of([v for v in column if v is not None]) for i, column in enumerate(COLUMNS)}
