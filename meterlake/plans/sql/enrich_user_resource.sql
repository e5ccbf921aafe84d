-- Valid events with their user's role and activity and their resource's type.
WITH {valid},
users AS (
    SELECT user_id, role, is_active FROM org_users WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY role NULLS FIRST, is_active NULLS FIRST) = 1
),
resources AS (
    SELECT resource_id, resource_type FROM cloud_resources WHERE resource_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY resource_type NULLS FIRST) = 1
)
SELECT v.event_id, v.user_id, v.resource_id, u.role, u.is_active, r.resource_type
FROM valid v LEFT JOIN users u USING (user_id) LEFT JOIN resources r USING (resource_id)
