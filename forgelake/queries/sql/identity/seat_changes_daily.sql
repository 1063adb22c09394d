WITH listed AS (
    SELECT organization_id, timezone('UTC', snapshot_at) AS listed_at, assignee_id, max(total_seats) AS total_seats,
        timezone('UTC', max(last_activity_at)) AS last_active, count(pending_cancellation_date) > 0 AS is_pending
    FROM seat_snapshots
    GROUP BY ALL
), complete AS (
    SELECT organization_id, listed_at::DATE AS snapshot_day, list(assignee_id) AS holders,
        count(*) FILTER (coalesce(last_active < listed_at - INTERVAL 30 DAY, true)) AS inactive,
        count(*) FILTER (is_pending) AS pending_cancellation
    FROM listed
    GROUP BY organization_id, listed_at
    HAVING count(*) = max(total_seats)
    QUALIFY listed_at = max(listed_at) OVER (PARTITION BY organization_id, snapshot_day)
), compared AS (
    SELECT *, lag(snapshot_day) OVER days AS previous_day, lag(holders) OVER days AS earlier,
        if(earlier IS NULL, NULL, len(list_intersect(holders, earlier))) AS stayed
    FROM complete
    WINDOW days AS (PARTITION BY organization_id ORDER BY snapshot_day)
)
SELECT organization_id, snapshot_day, previous_day, len(holders) AS seats, seats - stayed AS added,
    len(earlier) - stayed AS removed, inactive, pending_cancellation
FROM compared
