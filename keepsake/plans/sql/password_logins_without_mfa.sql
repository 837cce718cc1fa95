-- successful password logins with no second factor, per user
SELECT user_name, count(*) AS logins, count(DISTINCT client_ip) AS addresses, max(event_timestamp) AS last_seen
FROM login_history
WHERE is_success = 'YES' AND first_authentication_factor = 'PASSWORD'
  AND (second_authentication_factor IS NULL OR trim(second_authentication_factor) = '')
GROUP BY user_name
