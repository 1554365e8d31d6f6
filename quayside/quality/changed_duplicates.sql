WITH keyed_cells AS (FROM every_cell JOIN keyed_rows USING (dataset, row_id))
SELECT dataset, later.row_id, column_name, record_key,
       staged.trimmed AS staged_cell, later.trimmed AS later_cell
FROM keyed_cells later JOIN keyed_cells staged USING (dataset, record_key, column_name)
WHERE staged.destination = 'stage' AND staged.typed IS DISTINCT FROM later.typed
