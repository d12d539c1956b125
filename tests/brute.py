"""A deliberately naive, row-by-row model of the batch-by-batch load,
used to check the window-based implementation. It applies each batch in
order to a Python dict, exactly as the rules read."""

from __future__ import annotations

from dimflow.spec import AUDIT_COLUMNS, BATCH


def _low(v):
    return (v is not None, v if v is not None else 0)


def _text_key(raw):
    return tuple((x is not None, x or "") for x in raw)


def _same(a, b, cols):
    return all(a[c] == b[c] for c in cols)


def brute_load(entity, typed_rows, offending_batches):
    """Return (clean rows, change rows, dimension versions) as lists of dicts."""
    keys = list(entity.keys)
    body = [c for c in entity.business_columns if c not in keys]
    cols = [*entity.business_columns, *AUDIT_COLUMNS]
    batches = sorted({r[BATCH] for r in typed_rows})
    clean, changes, versions = {}, [], {}
    for b in batches:
        if b in offending_batches:
            continue
        winners = {}
        for r in typed_rows:
            if r[BATCH] != b:
                continue
            k = tuple(r[c] for c in keys)
            order = (_low(r[entity.modified]), _low(r["_stg_file_load_ts"]), _low(r["_stg_file_name"]),
                     _text_key(r["_raw"]), _low(r["_stg_file_md5"]))
            if k not in winners or order > winners[k][0]:
                winners[k] = (order, r)
        for k, (_, w) in winners.items():
            new = {c: w[c] for c in cols}
            old = clean.get(k)
            if old is None:
                clean[k] = new
                changes.append({**new, "_action": "INSERT", "_is_update": False, "_batch_ts": b})
                if entity.dimension:
                    versions.setdefault(k, []).append({**new, "_start": b, "_end": None})
                continue
            if entity.compare is not None:
                differs = any(w[c] != old[c] for c in entity.compare)
                if differs:
                    new = {**new, **{c: old[c] for c in entity.insert_only}}
                else:
                    new = dict(old)
            else:
                new = {**new, **{c: old[c] for c in entity.insert_only}}
                if entity.keep_first_copy_ts:
                    new[BATCH] = old[BATCH]
            if not _same(new, old, cols):
                changes.append({**old, "_action": "DELETE", "_is_update": True, "_batch_ts": b})
                changes.append({**new, "_action": "INSERT", "_is_update": True, "_batch_ts": b})
                if entity.dimension and not _same(new, old, entity.dimension.tracked):
                    versions[k][-1]["_end"] = b
                    versions[k].append({**new, "_start": b, "_end": None})
            clean[k] = new
    dim = [v for vs in versions.values() for v in vs]
    return list(clean.values()), changes, dim
