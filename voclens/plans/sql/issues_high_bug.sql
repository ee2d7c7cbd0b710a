-- Labelled high-urgency bugs, newest first.
SELECT id, source, issue_summary, category, urgency, sentiment, created_at
FROM feedback WHERE processing_failed = 0 AND urgency = 'high' AND category = 'bug'
ORDER BY created_at DESC, id ASC
