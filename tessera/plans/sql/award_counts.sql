-- How often each award was given.
SELECT a.award AS award, count(*)::BIGINT AS count FROM (SELECT unnest(awards) AS a FROM bios) GROUP BY a.award
