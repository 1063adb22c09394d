-- uses: audit_events
SELECT * FROM audit_events JOIN action_classes USING (action)
WHERE classification_version = (SELECT max(classification_version) FROM action_classes)
