-- uses: failure_log, insert_audit, delivery_outcomes
SELECT 'fetch_failure' AS kind, message, logged_at FROM failure_log
UNION ALL
SELECT 'insert_audit', message, logged_at FROM insert_audit
UNION ALL
SELECT 'send_success', 'Mailing done, recipients: ' || n_sent, fire_at FROM delivery_outcomes WHERE status = 'sent'
UNION ALL
SELECT 'send_failure', 'Mailing failed: ' || coalesce(first_error, status), fire_at
FROM delivery_outcomes WHERE status IN ('failed', 'no_members')
