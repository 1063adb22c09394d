-- uses: audit_documents
SELECT *, event_timestamp::DATE AS event_day FROM audit_documents WHERE sound
