-- uses: envelopes
-- Each key's weekly winners are offered to the table one after the other.
WITH RECURSIVE winners AS (
    SELECT table_name, record_key, date_trunc('week', timezone('UTC', object_modified_at)) AS week,
        struct_pack(report_day, collection_date, collected_at, raw_payload, bronze_object_path) AS offered
    FROM envelopes
    WHERE fault IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name, record_key, week
        ORDER BY collection_date DESC, collected_at DESC, object_path DESC, position DESC
    ) = 1
), offers AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, record_key ORDER BY week) AS turn FROM winners
), states AS (
    SELECT table_name, record_key, turn, offered AS held FROM offers WHERE turn = 1
    UNION ALL
    SELECT table_name, record_key, offers.turn,
        CASE
            WHEN offered.collection_date > held.collection_date THEN offered
            WHEN offered.collection_date = held.collection_date AND offered.collected_at >= held.collected_at
                THEN offered
            ELSE held
        END
    FROM states JOIN offers USING (table_name, record_key)
    WHERE offers.turn = states.turn + 1
)
SELECT table_name, record_key, held.*
FROM states
QUALIFY turn = max(turn) OVER (PARTITION BY table_name, record_key)
