"""Declared schemas of the landing and bronze tables. Nothing is inferred from data."""

# One HTTP request at the webhook receiver.
WEBHOOK_REQUESTS = """
    request_id bigint, request_time_epoch_ms bigint, content_type string, delivery_header string,
    event_header string, body string
"""

# One delivery attempt. Older files lack the receipt time, the signature and the trust state.
WEBHOOK_BRONZE = """
    id string, received_at_epoch_ms bigint, event_type string, action string,
    repository struct<id: bigint, name: string, full_name: string, html_url: string>,
    sender struct<id: bigint, login: string, type: string>,
    raw_payload string, signature_valid boolean, trust_state string, year string, month string, day string
"""
WEBHOOK_DELIVERIES = f"{WEBHOOK_BRONZE}, object_path string, object_modified_at timestamp, row_index bigint"

# One notice of a stored audit file, with its gzip content.
AUDIT_OBJECTS = """
    object_key string, version_id string, bucket string, size_bytes bigint, arrived_at timestamp, content binary
"""

# One normalized copy of an audit event, in the folder of the hour in which it was processed.
AUDIT_RECORDS = """
    document_id string, event_timestamp timestamp, action string, action_category string, action_name string,
    operation_type string, actor string, actor_id bigint, actor_is_bot boolean, business string,
    business_id bigint, organization string, organization_id bigint, repository string, repository_id bigint,
    user_login string, user_id bigint, request_id string, source_ip string, user_agent string,
    programmatic_access_type string, request_method string, route string, status_code int, url_path string,
    pull_request_id bigint, workflow_run_id bigint, raw_payload string, payload_sha256 string,
    source_bucket string, source_object_key string, source_object_version string, source_record_index int,
    schema_version int, normalized_at timestamp, record_family string, assistant_record_type string,
    event_id string, platform_request_id string, enterprise_id bigint, endpoint string, truncated boolean,
    year string, month string, day string, hour string
"""

# An audit object or record that was refused, in the folder of its day and reason.
AUDIT_QUARANTINE = """
    source_bucket string, source_object_key string, source_object_version string, source_record_index int,
    arrived_at timestamp, quarantined_at timestamp, year string, month string, day string, reason string
"""

# The versioned, hand-kept classification of privileged audit actions.
ACTION_CLASSES = "classification_version int, action string, risk_category string, governance_class string"

# One archived file of a billing or usage collection task.
REPORT_DOWNLOADS = """
    enterprise_slug string, source string, report_type string, report_day date, collection_date date,
    collected_at timestamp, http_status int, file_index int, content binary
"""

_ENVELOPE = """
    collection_id string, collection_date string, collected_at string, enterprise_slug string,
    report_day string, raw_payload string, year string, month string, day string, report_type string
"""

# One line of a collected billing report.
BILLING_BRONZE = f"""{_ENVELOPE},
    organization_login string, user_login string, product string, sku string, model string, unit_type string,
    price_per_unit double, gross_quantity double, gross_amount double, discount_quantity double,
    discount_amount double, net_quantity double, net_amount double, cost_center_id string,
    cost_center_name string, line_number bigint
"""
BILLING_ENVELOPES = (
    f"{BILLING_BRONZE}, object_path string, object_modified_at timestamp"
)

# One line of a collected usage report.
USAGE_BRONZE = f"""{_ENVELOPE},
    record_index bigint, record_id string, user_id bigint, user_login string, organization_id bigint,
    organization_login string, repository_id bigint, repository_full_name string, team_id bigint, team_slug string
"""
USAGE_ENVELOPES = f"{USAGE_BRONZE}, object_path string, object_modified_at timestamp"

# The platform's own rolling totals of one user.
USAGE_WINDOWS = """
    enterprise_id string, user_id bigint, report_start_day date, report_end_day date, retrieved_at timestamp,
    user_initiated_interaction_count bigint, code_generation_activity_count bigint,
    code_acceptance_activity_count bigint
"""

# One page of an enterprise's daily licence roster.
LICENSE_PAGES = """
    enterprise_slug string, snapshot_date date, page_number int, collected_at timestamp, http_status int, body string
"""

# One assistant seat in one listing of an organization's seats.
SEAT_SNAPSHOTS = """
    organization_id bigint, snapshot_at timestamp, assignee_id bigint, assignee_login string,
    assigning_team_id bigint, total_seats int, plan_type string, created_at timestamp,
    pending_cancellation_date date, last_activity_at timestamp, last_activity_editor string
"""

# A file that is read whole.
BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"

BY_TABLE = {
    "webhook_requests": WEBHOOK_REQUESTS,
    "webhook_deliveries": WEBHOOK_DELIVERIES,
    "audit_objects": AUDIT_OBJECTS,
    "audit_records": AUDIT_RECORDS,
    "action_classes": ACTION_CLASSES,
    "report_downloads": REPORT_DOWNLOADS,
    "billing_envelopes": BILLING_ENVELOPES,
    "usage_envelopes": USAGE_ENVELOPES,
    "usage_windows": USAGE_WINDOWS,
    "license_pages": LICENSE_PAGES,
    "seat_snapshots": SEAT_SNAPSHOTS,
}
