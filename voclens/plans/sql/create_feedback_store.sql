-- The stored table as it is.
SELECT id, source, text, created_at, sentiment, category, issue_summary, urgency, processed_at, processing_failed
FROM feedback
