SELECT id AS delivery_id, event_type, nullif(action, '') AS action, repository.full_name AS repository,
    sender.login AS sender
FROM webhook_deliveries
