-- The manual-review queue.
SELECT id, text, source FROM feedback WHERE processing_failed = 1 ORDER BY id
