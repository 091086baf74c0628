"""Brute-force reference implementations used by the tests (plain Python over collected rows)."""

from __future__ import annotations


def union_find_entities(rows) -> dict[tuple, str]:
    """rows: (kind, file_id, src_row, mail_key, phone_key, place_name, place_cod) -> entity id per record."""
    parent: dict[tuple, tuple] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            if rb < ra:
                ra, rb = rb, ra
            parent[rb] = ra

    first_by_key: dict[tuple, tuple] = {}
    for kind, file_id, src_row, mail, phone, pname, pcod in rows:
        rid = (kind, file_id, src_row)
        parent.setdefault(rid, rid)
        keys = []
        if mail is not None:
            keys.append(("mail", mail))
        if phone is not None:
            keys.append(("phone", phone))
        if pname is not None and pcod is not None:
            keys.append(("place", pname, pcod))
        for k in keys:
            if k in first_by_key:
                union(rid, first_by_key[k])
            else:
                first_by_key[k] = rid
    groups: dict[tuple, tuple] = {}
    for rid in parent:
        r = find(rid)
        groups[r] = min(groups.get(r, rid), rid)
    return {rid: "{}:{}:{}".format(*groups[find(rid)]) for rid in parent}
