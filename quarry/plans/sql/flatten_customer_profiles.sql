-- Customer export rows with the JSON profile expanded.
SELECT customer_id, email, CASE WHEN v THEN json_extract_string(pj, '$.first_name') END AS first_name,
       CASE WHEN v THEN json_extract_string(pj, '$.last_name') END AS last_name,
       CASE WHEN v THEN json_extract_string(pj, '$.gender') END AS gender,
       CASE WHEN v THEN json_extract_string(pj, '$.address.street') END AS street,
       CASE WHEN v THEN json_extract_string(pj, '$.address.city') END AS city,
       CASE WHEN v THEN json_extract_string(pj, '$.address.country') END AS country,
       v AS profile_valid, CAST(updated AS TIMESTAMPTZ) AS updated_at
FROM (SELECT *, coalesce(CASE WHEN json_valid(profile) THEN json_type(profile) = 'OBJECT' ELSE false END, false) AS v,
             CASE WHEN coalesce(CASE WHEN json_valid(profile) THEN json_type(profile) = 'OBJECT' ELSE false END, false) THEN profile ELSE '{}' END AS pj FROM customer_profiles)
