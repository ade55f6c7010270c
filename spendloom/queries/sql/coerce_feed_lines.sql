SELECT * EXCLUDE (arrived_at, cells, problem), problem IS NULL AS is_valid FROM {typed_lines}
