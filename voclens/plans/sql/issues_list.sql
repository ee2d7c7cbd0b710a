-- Labelled issues, newest first.
SELECT id, source, issue_summary, category, urgency, sentiment, created_at
FROM feedback WHERE processing_failed = 0
ORDER BY created_at DESC, id ASC
