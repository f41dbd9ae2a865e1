SELECT id, email, name, role, is_active FROM admins WHERE id IN (SELECT actor_id FROM change_requests WHERE actor_id IS NOT NULL)
