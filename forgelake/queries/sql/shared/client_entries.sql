-- uses: current_records
-- One row per element of a record's client list; ``element`` is the path of its fields.
SELECT *, format('totals_by_client[{}].', client_position - 1) AS element, text_at[element || 'client'] AS client
FROM (SELECT *, generate_subscripts(list_at['totals_by_client'], 1)::INT AS client_position FROM current_records)
