-- Distinct award givers.
SELECT DISTINCT a.by AS by FROM (SELECT unnest(awards) AS a FROM bios) WHERE a.by IS NOT NULL
