-- Documents with fewer than three awards or with the contribution 'FP'.
SELECT * FROM bios
WHERE (awards IS NOT NULL AND len(awards) < 3) OR coalesce(list_contains(contribs, 'FP'), false)
