-- Both directions of every pair of applications that share three users or more.
WITH members AS ${audience_members}
SELECT a.application, b.application AS other_application, count(*) AS shared_users,
       a.users + b.users - shared_users AS either_users,
       shared_users * (SELECT count(DISTINCT user_id) FROM members) / (a.users * b.users) AS lift
FROM members a JOIN members b ON a.user_id = b.user_id AND a.application <> b.application
GROUP BY a.application, b.application, a.users, b.users
HAVING count(*) >= 3
