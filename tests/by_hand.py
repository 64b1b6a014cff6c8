"""Pure-Python reference implementations that replay requests sequentially on lists of rows."""

from canvass.sources.schemas import FACT_COLUMNS, PRECINCT_COLUMNS


def replay_transfers(
    feed: list[dict], requests: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Apply transfers in request order and return their outcomes and the updated feed."""
    feed = [dict(row) for row in feed]
    outcomes = []
    for request in sorted(requests, key=lambda r: r["request_id"]):
        from_candidate = (request["from_candidate"] or "").lower()
        amount = request["vote_num"] or 0
        precinct_rows = [
            row
            for row in feed
            if _non_null_equal(row["precinct"], request["precinct"]) and row["ts"]
        ]
        matches = [row for row in precinct_rows if row["ts"] == request["ts"]]
        if from_candidate not in ("amber", "cobalt") or amount < 1 or len(matches) != 1:
            outcomes.append(request | {"status": "invalid", "available": None})
            continue
        available = matches[0][from_candidate]
        if available is not None and amount > available:
            outcomes.append(request | {"status": "not_enough", "available": available})
            continue
        outcomes.append(request | {"status": "applied", "available": available})
        for row in precinct_rows:
            for column in ("amber", "cobalt"):
                if row["ts"] >= request["ts"] and row[column] is not None:
                    row[column] += -amount if column == from_candidate else amount
    return outcomes, feed


class Tables:
    """In-memory precinct and fact tables with their audit logs, updated in place."""

    def __init__(self, precincts: list[dict], facts: list[dict]) -> None:
        self.precincts = [
            row | {"first_name": row["precinct"], "updates": 0} for row in precincts
        ]
        self.facts = [row | {"last_request_id": None} for row in facts]
        self.precinct_audit = []
        self.fact_audit = []
        self.outcomes = []

    def run(self, precinct_requests: list[dict], fact_requests: list[dict]) -> "Tables":
        tagged_requests = [(request, "precinct") for request in precinct_requests]
        tagged_requests += [(request, "fact") for request in fact_requests]
        for request, target in sorted(
            tagged_requests, key=lambda pair: pair[0]["request_id"]
        ):
            if request["op"] in ("insert", "update", "delete"):
                apply_change = (
                    self._change_facts if target == "fact" else self._change_precinct
                )
                self.outcomes.append(
                    request | {"target": target, "status": apply_change(request)}
                )
        return self

    def _find(self, name: str | None) -> dict | None:
        return next((row for row in self.precincts if row["precinct"] == name), None)

    def _change_precinct(self, request: dict) -> str:
        op, name = request["op"], request["precinct"]
        values = {column: request[column] for column in PRECINCT_COLUMNS}
        exceeds_max_length = (
            len(values["state"] or "") > 2 or len(values["locality"] or "") > 255
        )
        if op != "delete" and exceeds_max_length:
            return "rejected"
        if op == "insert":
            if name is None or self._find(name):
                return "rejected"
            self.precincts.append(values | {"first_name": name, "updates": 0})
            self.precinct_audit.append(request)
            return "applied"

        row = self._find(request["old_precinct"])
        if row is None:
            return "noop"
        referencing_facts = [
            fact for fact in self.facts if fact["precinct"] == row["precinct"]
        ]
        if op == "update" and name != row["precinct"]:
            if name is None or self._find(name) or referencing_facts:
                return "rejected"
        self.precinct_audit.append(request | row)
        if op == "update":
            row.update(values, updates=row["updates"] + 1)
        else:
            self.precincts.remove(row)
            for fact in referencing_facts:
                fact["precinct"] = None
        return "applied"

    def _change_facts(self, request: dict) -> str:
        op = request["op"]
        values = {column: request[column] for column in FACT_COLUMNS}
        values["last_request_id"] = request["request_id"]
        if op != "delete" and _violates_constraints(values):
            return "rejected"
        name = request["old_precinct"]
        ts = request["old_ts"]
        matches = [
            r
            for r in self.facts
            if _non_null_equal(r["precinct"], name) and _non_null_equal(r["ts"], ts)
        ]
        if op != "insert" and not matches:
            return "noop"
        if (
            op != "delete"
            and values["precinct"] is not None
            and not self._find(values["precinct"])
        ):
            return "rejected"
        if op == "insert":
            self.facts.append(values)
            self.fact_audit.append(request | {"old_id": None})
            return "applied"
        for row in matches:
            if op == "update":
                self.fact_audit.append(
                    request | row | {"id": request["id"], "old_id": row["id"]}
                )
                row.update(values)
            else:
                self.fact_audit.append(request | row | {"old_id": None})
                self.facts.remove(row)
        return "applied"


def _non_null_equal(left: object, right: object) -> bool:
    return left is not None and left == right


def _violates_constraints(row: dict) -> bool:
    counts = row["totalvotes"], row["amber"], row["cobalt"]
    return (
        len(row["id"] or "") > 255
        or (row["ts"] is not None and not 3 <= row["ts"].day <= 11)
        or (None not in counts and counts[0] < counts[1] + counts[2])
    )
