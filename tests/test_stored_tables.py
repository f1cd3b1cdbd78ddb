"""What the queries over single steps return, against the sequential model of the job."""

import pytest

from dimsmith.plans import queries as q
from tests.conftest import data_dir
from tests.model import Model, kind_and_cell


@pytest.fixture(scope="module")
def case():
    return data_dir("odd"), Model.load(data_dir("odd"))


def test_steps_match_model(spark, case):
    folder, model = case
    text = lambda obj: obj["table"] if obj and isinstance(obj.get("table"), str) else None
    data = {s: o["data"] for s, o in model.objects.items() if o and isinstance(o.get("data"), dict)}
    assert {r.seq: r.text for r in q.decode_records(spark, folder).collect()} == model.decoded
    assert {r.seq: (r.is_object, r.source_table, r.has_data) for r in q.parse_events(spark, folder).collect()} == {
        s: (o is not None, text(o), s in data) for s, o in model.objects.items()}
    cells = {(s, c): kind_and_cell(v) for s, d in data.items() for c, v in d.items()}
    assert {(r.seq, r.column_name): (r.kind, r.cell_value) for r in q.stringify_values(spark, folder).collect()} == cells
    assert {(r.seq, r.source_table, r.column_name): r.cell_value for r in q.extract_payload(spark, folder).collect()} == {
        (s, text(model.objects[s]), c): v for (s, c), (_, v) in cells.items() if text(model.objects[s]) is not None}
    kept = {(s, c): c in version["names"] for s, (_, version) in model.routed.items() if s in data for c in data[s]}
    assert {(r.seq, r.column_name): r.kept for r in q.prune_columns(spark, folder).collect()} == kept
