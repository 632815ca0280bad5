-- The latest audit of each classification reply.
SELECT reply_id, audit.*
FROM audit_replies
JOIN parse_audits AS audit USING (audit_id)
QUALIFY row_number() OVER (PARTITION BY reply_id ORDER BY replied_at DESC, audit_id DESC) = 1
