-- Rows breaking the table's rules, with the first rule broken.
SELECT id, reason FROM (
  SELECT id, CASE
    WHEN processing_failed IS NULL THEN 'flag_null'
    WHEN processing_failed NOT IN (0, 1) THEN 'flag_value'
    WHEN processing_failed = 0 AND (sentiment IS NULL OR category IS NULL OR issue_summary IS NULL
         OR urgency IS NULL OR processed_at IS NULL) THEN 'missing_label'
    WHEN processing_failed = 1 AND (sentiment IS NOT NULL OR category IS NOT NULL OR issue_summary IS NOT NULL
         OR urgency IS NOT NULL OR processed_at IS NOT NULL) THEN 'stray_label'
    WHEN sentiment NOT IN ('positive', 'negative', 'neutral', 'mixed')
      OR category NOT IN ('bug', 'feature_request', 'praise', 'support_experience', 'billing', 'other')
      OR urgency NOT IN ('low', 'medium', 'high') THEN 'bad_label'
    WHEN length(issue_summary) > 200 THEN 'long_summary'
  END AS reason FROM feedback) WHERE reason IS NOT NULL
