"""A small sequential model of the dimension job, for checking the Spark plans.

It replays the change topic and the rule stream record by record in seq order with plain
dictionaries, exactly as the job is specified, without any Spark. Tests compare the
Spark results with it on small tables.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import pyarrow.parquet as pq

RULE_FIELDS = ("source_table", "source_type", "sink_table", "sink_type",
               "sink_columns", "sink_pk", "sink_extend")


class Num(str):
    pass


def _bad_constant(_):
    raise ValueError("not JSON")


def strict_object(text):
    """The parsed object, or None when text is not exactly one JSON object."""
    if text is None:
        return None
    try:
        v = json.loads(text, parse_int=Num, parse_float=Num, parse_constant=_bad_constant)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def render(v):
    if isinstance(v, Num):
        return str(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if v is True:
        return "true"
    if v is False:
        return "false"
    if v is None:
        return "null"
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + render(x) for k, x in v.items()) + "}"
    return "[" + ",".join(render(x) for x in v) + "]"


def kind_and_cell(v):
    if isinstance(v, Num):
        return "number", str(v)
    if isinstance(v, str):
        return "string", (None if v == "" else v)
    if isinstance(v, bool):
        return "boolean", "true" if v else "false"
    if v is None:
        return "null", None
    if isinstance(v, dict):
        return "object", render(v)
    return "array", render(v)


def names_of(sink_columns):
    return [n for n in sink_columns.split(",") if n != ""]


@dataclass
class Model:
    changes: list  # (seq, value bytes | None, type...) distinct by seq, in seq order
    rules: list    # (seq, value str | None) in seq order
    decoded: dict = field(default_factory=dict)
    objects: dict = field(default_factory=dict)
    versions: list = field(default_factory=list)
    rule_rejects: dict = field(default_factory=dict)
    targets: dict = field(default_factory=dict)
    routed: dict = field(default_factory=dict)
    rejects: dict = field(default_factory=dict)
    cells: dict = field(default_factory=dict)
    writes: list = field(default_factory=list)

    @classmethod
    def load(cls, folder: str, upto: int | None = None) -> "Model":
        ch = pq.read_table(f"{folder}/db_changes.parquet", columns=["seq", "value"]).to_pylist()
        ru = pq.read_table(f"{folder}/rule_changes.parquet").to_pylist()
        seen = {}
        for r in ch:
            if upto is not None and r["seq"] > upto:
                continue
            seen.setdefault(r["seq"], r["value"])
        rules = sorted((r["seq"], r["value"]) for r in ru if upto is None or r["seq"] <= upto)
        m = cls(sorted(seen.items()), rules)
        m.run()
        return m

    def run(self):
        for seq, value in self.changes:
            if value is None:
                continue
            self.decoded[seq] = bytes(value).decode("utf-8", "replace")
            self.objects[seq] = strict_object(self.decoded[seq])
        self._fold_rules()
        self._replay()

    def _fold_rules(self):
        active = {}   # source_table -> index into versions
        for seq, value in self.rules:
            if value is None:
                continue
            obj = strict_object(value)
            op = obj.get("op") if obj is not None else None
            if obj is None or "op" not in obj:
                self.rule_rejects[seq] = (None, None, "not_json")
                continue
            op_text = kind_and_cell(op)[1] if not isinstance(op, str) else op
            image = obj.get("before") if op_text == "d" else obj.get("after")
            if not isinstance(image, dict):
                self.rule_rejects[seq] = (op_text, None, "not_json")
                continue
            rule = {f: (None if image.get(f) is None else
                        (image[f] if isinstance(image[f], str) else render(image[f])))
                    for f in RULE_FIELDS}
            src = rule["source_table"]
            if op_text == "d":
                if src in active:
                    self.versions[active.pop(src)]["valid_to"] = seq
                continue
            cols = rule["sink_columns"]
            if cols is None or not names_of(cols):
                self.rule_rejects[seq] = (op_text, src, "no_columns")
                continue
            key = rule["sink_pk"] if rule["sink_pk"] is not None else "id"
            if key == "" or "," in key or key not in names_of(cols):
                self.rule_rejects[seq] = (op_text, src, "bad_key")
                continue
            t = rule["sink_table"]
            uniq = list(dict.fromkeys(names_of(cols)))
            if t is not None and t not in self.targets:
                self.targets[t] = {"key": key, "columns": uniq, "created_seq": seq,
                                   "extend": rule["sink_extend"] or ""}
            elif t is not None:
                for c in uniq:
                    if c not in self.targets[t]["columns"]:
                        self.targets[t]["columns"].append(c)
            if src is None:
                continue
            if src in active:
                self.versions[active[src]]["valid_to"] = seq
            self.versions.append(dict(rule, valid_from=seq, valid_to=None, key_column=key,
                                      names=names_of(cols)))
            active[src] = len(self.versions) - 1

    def version_for(self, table, seq):
        for v in self.versions:
            if v["source_table"] == table and v["valid_from"] < seq and (
                    v["valid_to"] is None or seq < v["valid_to"]):
                return v
        return None

    def _replay(self):
        for seq, obj in sorted(self.objects.items()):
            if obj is None:
                self.rejects[seq] = ("not_json", None)
                continue
            table = obj.get("table")
            if not isinstance(table, str):
                continue
            v = self.version_for(table, seq)
            if v is None:
                continue
            data = obj.get("data")
            self.routed[seq] = (table, v)
            if not isinstance(data, dict):
                self.rejects[seq] = ("no_data", table)
                continue
            kept = {k: kind_and_cell(x)[1] for k, x in data.items() if k in v["names"]}
            target = self.targets[v["sink_table"]]
            pk = kept.get(target["key"])
            if pk is None:
                self.rejects[seq] = ("no_key", table)
                continue
            self.writes.append((seq, v["sink_table"], pk, kept, obj.get("type"), table))
            for c, val in kept.items():
                self.cells[(v["sink_table"], pk, c)] = (val, seq)

    def dim_sync(self):
        return {k: val for k, (val, _) in self.cells.items()}
