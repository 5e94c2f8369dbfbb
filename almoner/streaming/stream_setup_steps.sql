SELECT DISTINCT c.request_id AS campaign_request_id, s.request_id AS step_request_id, s.kind AS step_kind,
       (epoch_us(s.submitted_at) - epoch_us(c.submitted_at)) // 1000000 AS seconds_after
FROM requests c
LEFT JOIN requests s
  ON s.parent_request_id = c.request_id AND s.kind IN ('setup_register', 'setup_enroll', 'setup_event')
 AND s.submitted_at BETWEEN c.submitted_at AND c.submitted_at + INTERVAL 60 MINUTE
WHERE c.kind = 'create_campaign'
