"""Builders of tiny stage tables for tests."""

from datetime import datetime

from dimflow.spec import AUDIT_COLUMNS


def ts(text):
    return datetime.fromisoformat(text)


def stage_frame(spark, entity, batches):
    """``batches``: list of (batch time text, file name, [row dict, ...]).
    Missing stage fields are NULL; the file time is one hour before the batch."""
    cols = entity.stage_columns
    rows = []
    for batch, file_name, items in batches:
        b = ts(batch)
        for item in items:
            rows.append(tuple(item.get(c) for c in cols) + (file_name, b.replace(hour=0), "0" * 32, b))
    schema = ", ".join(f"{c} string" for c in cols)
    schema += ", _stg_file_name string, _stg_file_load_ts timestamp_ntz, _stg_file_md5 string, _copy_data_ts timestamp_ntz"
    return spark.createDataFrame(rows, schema).select(*cols, *AUDIT_COLUMNS)
