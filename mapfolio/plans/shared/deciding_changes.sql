-- The last usable change of each code.
SELECT c.*
FROM commune_changes c JOIN outlines ON source = 'changes' AND id = change_id::VARCHAR
WHERE commune_code IS NOT NULL
    AND (change_kind = 'delete' OR change_kind = 'upsert' AND status = 'sound')
QUALIFY row_number() OVER (PARTITION BY commune_code ORDER BY effective_at DESC, change_id DESC) = 1
