"""DuckDB statement stating what the checkpoint report returns."""

from __future__ import annotations

LOAD_CHECKPOINTS_SQL = """
WITH cur AS (
  SELECT * FROM checkpoints
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY saved_at DESC, checkpoint_id DESC) = 1),
chk AS (
  SELECT *, CASE WHEN json_valid(metadata) THEN json_type(metadata) = 'OBJECT' ELSE false END AS metadata_ok
  FROM cur)
SELECT run_id, checkpoint_id, symbol, model, epoch,
  CAST(len(tensors) AS INTEGER) AS n_tensors,
  CAST(coalesce(list_sum([len(t.data) for t in tensors]), 0) AS BIGINT) AS n_values,
  coalesce(list_bool_and([len(t.data) = list_reduce(list_prepend(1, t.shape), lambda a, b: a * b)
                          for t in tensors]), true) AS shapes_ok,
  metadata_ok,
  json_extract_string(safe_meta, '$.config') AS config,
  TRY_CAST(json_extract(safe_meta, '$.seq_len') AS INTEGER) AS seq_len
FROM (SELECT *, CASE WHEN metadata_ok THEN metadata END AS safe_meta FROM chk)"""
