"""The call-by-call rules that tasks apply to one group of interdependent requests.

Only keys and counts come through here. Each function is a step for ``replay_in_order``: rows
without a ``request_id`` are the opening state, and the closing state goes out in the same form.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

from canvass.changes.batch import APPLIED, DELETE, INSERT, NOOP, REJECTED

INSUFFICIENT_BALANCE = "not_enough"


def settle_moves(rows: list[dict]) -> Iterator[dict]:
    """Check each transfer of one precinct against the transfers accepted before it.

    A transfer sees those that start at or before its own time; a Fenwick tree keeps these sums.
    """
    slots = {
        ts: slot for slot, ts in enumerate(sorted({row["ts"] for row in rows}), start=1)
    }
    tree = [0] * (len(slots) + 1)
    net = Counter()
    for row in rows:
        amount = row["to_amber"]
        if row["request_id"] is not None:
            available, slot = row["available"], slots[row["ts"]]
            while slot and available is not None:
                available += tree[slot] if amount < 0 else -tree[slot]
                slot -= slot & -slot
            covered = available is None or abs(amount) <= available
            yield row | {
                "available": available,
                "status": APPLIED if covered else INSUFFICIENT_BALANCE,
            }
            if not covered:
                continue
        net[row["ts"]] += amount
        slot = slots[row["ts"]]
        while slot < len(tree):
            tree[slot] += amount
            slot += slot & -slot
    for ts, amount in net.items():
        yield {"precinct": rows[0]["precinct"], "ts": ts, "to_amber": amount}


def settle_changes(rows: list[dict]) -> Iterator[dict]:
    """Decide precinct and fact requests on a set of linked names, with both keys in force."""
    precincts = {}
    facts = defaultdict(Counter)
    for row in rows:
        if row["request_id"] is not None:
            change = _change_facts if row["on_facts"] else _change_precinct
            yield row | change(row, precincts, facts)
        elif row["on_facts"]:
            facts[row["precinct"]][row["ts"]] = row["copies"]
        else:
            precincts[row["precinct"]] = {
                key: row[key] for key in ("first_name", "updates")
            }
    for name, lineage in precincts.items():
        yield {"on_facts": False, "precinct": name, **lineage}
    for name, readings in facts.items():
        for ts, copies in readings.items():
            yield {"on_facts": True, "precinct": name, "ts": ts, "copies": copies}


def _change_precinct(request: dict, precincts: dict, facts: dict) -> dict:
    op = request["op"]
    old = request["old_precinct"]
    new = request["precinct"]
    if op != INSERT and old not in precincts:
        return {"status": NOOP}
    if op == DELETE:
        del precincts[old]
        facts[old].clear()
        return {"status": APPLIED}
    if new is None or (new != old and (new in precincts or facts[old])):
        return {"status": REJECTED}
    if op == INSERT:
        precincts[new] = {"first_name": request["first_name"], "updates": 0}
    else:
        precincts[new] = precincts.pop(old)
        precincts[new]["updates"] += 1
    return {"status": APPLIED, **precincts[new]}


def _change_facts(request: dict, precincts: dict, facts: dict) -> dict:
    op = request["op"]
    old_ts = request["old_ts"]
    new = request["precinct"]
    readings = facts[request["old_precinct"]]
    if op != INSERT and (old_ts is None or old_ts not in readings):
        return {"status": NOOP}
    if new is not None and not (request["has_parent"] or new in precincts):
        return {"status": REJECTED}
    copies = 1 if op == INSERT else readings.pop(old_ts)
    if new is not None:
        facts[new][request["ts"]] += copies
    return {"status": APPLIED, "copies": copies}
