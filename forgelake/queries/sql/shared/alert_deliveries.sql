-- uses: deliveries
SELECT delivery.*,
    left(event_type, -length('_alert')) AS alert_kind,
    int_at['alert.number'] AS alert_number,
    text_at['alert.state'] AS state,
    coalesce(text_at['alert.security_advisory.severity'], text_at['alert.rule.security_severity_level'],
        text_at['alert.rule.severity']) AS severity,
    coalesce(text_at['alert.resolution'], text_at['alert.dismissed_reason']) AS resolution,
    coalesce(text_at['alert.resolution_comment'], text_at['alert.dismissed_comment']) AS resolution_comment,
    text_at['alert.secret_type'] AS secret_type,
    text_at['alert.dependency.package.name'] AS dependency_package,
    text_at['alert.dependency.version_requirement'] AS dependency_version_requirement,
    time_at['alert.created_at'] AS created_at,
    time_at['alert.updated_at'] AS updated_at,
    time_at['alert.resolved_at'] AS resolved_at,
    time_at['alert.dismissed_at'] AS dismissed_at,
    time_at['alert.fixed_at'] AS fixed_at
FROM deliveries
WHERE event_family = 'security_alerts'
