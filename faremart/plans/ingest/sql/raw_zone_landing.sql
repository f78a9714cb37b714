SELECT fetch_id, verdict,
    CASE WHEN verdict = 'accepted' THEN
        'departure=' || departure || '/arrival=' || arrival
            || strftime(fetched_at, '/date=%d-%m-%Y/time=%H-%M')
    END AS folder,
    CASE WHEN verdict = 'accepted' THEN strlen(body) END AS body_bytes
FROM $judged_answers
