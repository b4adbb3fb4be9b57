-- uses: validate_requests
SELECT DISTINCT * FROM user_requests WHERE request_id IN (SELECT request_id FROM validate_requests WHERE is_valid)
