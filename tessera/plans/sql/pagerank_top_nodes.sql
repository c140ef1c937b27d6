-- The 100 highest undamped ranks after fifty rounds.
WITH e AS (SELECT src, dst, count(*) AS mult FROM links WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst),
d AS (SELECT src, sum(mult) AS outdeg FROM e GROUP BY src),
w AS (SELECT e.src, e.dst, e.mult / d.outdeg AS share FROM e JOIN d ON d.src = e.src),
r0 AS (SELECT src AS node, 1.0::DOUBLE AS rank FROM d),
r1 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r0 r JOIN w ON w.src = r.node GROUP BY w.dst),
r2 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r1 r JOIN w ON w.src = r.node GROUP BY w.dst),
r3 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r2 r JOIN w ON w.src = r.node GROUP BY w.dst),
r4 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r3 r JOIN w ON w.src = r.node GROUP BY w.dst),
r5 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r4 r JOIN w ON w.src = r.node GROUP BY w.dst),
r6 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r5 r JOIN w ON w.src = r.node GROUP BY w.dst),
r7 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r6 r JOIN w ON w.src = r.node GROUP BY w.dst),
r8 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r7 r JOIN w ON w.src = r.node GROUP BY w.dst),
r9 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r8 r JOIN w ON w.src = r.node GROUP BY w.dst),
r10 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r9 r JOIN w ON w.src = r.node GROUP BY w.dst),
r11 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r10 r JOIN w ON w.src = r.node GROUP BY w.dst),
r12 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r11 r JOIN w ON w.src = r.node GROUP BY w.dst),
r13 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r12 r JOIN w ON w.src = r.node GROUP BY w.dst),
r14 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r13 r JOIN w ON w.src = r.node GROUP BY w.dst),
r15 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r14 r JOIN w ON w.src = r.node GROUP BY w.dst),
r16 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r15 r JOIN w ON w.src = r.node GROUP BY w.dst),
r17 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r16 r JOIN w ON w.src = r.node GROUP BY w.dst),
r18 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r17 r JOIN w ON w.src = r.node GROUP BY w.dst),
r19 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r18 r JOIN w ON w.src = r.node GROUP BY w.dst),
r20 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r19 r JOIN w ON w.src = r.node GROUP BY w.dst),
r21 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r20 r JOIN w ON w.src = r.node GROUP BY w.dst),
r22 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r21 r JOIN w ON w.src = r.node GROUP BY w.dst),
r23 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r22 r JOIN w ON w.src = r.node GROUP BY w.dst),
r24 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r23 r JOIN w ON w.src = r.node GROUP BY w.dst),
r25 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r24 r JOIN w ON w.src = r.node GROUP BY w.dst),
r26 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r25 r JOIN w ON w.src = r.node GROUP BY w.dst),
r27 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r26 r JOIN w ON w.src = r.node GROUP BY w.dst),
r28 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r27 r JOIN w ON w.src = r.node GROUP BY w.dst),
r29 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r28 r JOIN w ON w.src = r.node GROUP BY w.dst),
r30 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r29 r JOIN w ON w.src = r.node GROUP BY w.dst),
r31 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r30 r JOIN w ON w.src = r.node GROUP BY w.dst),
r32 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r31 r JOIN w ON w.src = r.node GROUP BY w.dst),
r33 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r32 r JOIN w ON w.src = r.node GROUP BY w.dst),
r34 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r33 r JOIN w ON w.src = r.node GROUP BY w.dst),
r35 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r34 r JOIN w ON w.src = r.node GROUP BY w.dst),
r36 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r35 r JOIN w ON w.src = r.node GROUP BY w.dst),
r37 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r36 r JOIN w ON w.src = r.node GROUP BY w.dst),
r38 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r37 r JOIN w ON w.src = r.node GROUP BY w.dst),
r39 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r38 r JOIN w ON w.src = r.node GROUP BY w.dst),
r40 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r39 r JOIN w ON w.src = r.node GROUP BY w.dst),
r41 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r40 r JOIN w ON w.src = r.node GROUP BY w.dst),
r42 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r41 r JOIN w ON w.src = r.node GROUP BY w.dst),
r43 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r42 r JOIN w ON w.src = r.node GROUP BY w.dst),
r44 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r43 r JOIN w ON w.src = r.node GROUP BY w.dst),
r45 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r44 r JOIN w ON w.src = r.node GROUP BY w.dst),
r46 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r45 r JOIN w ON w.src = r.node GROUP BY w.dst),
r47 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r46 r JOIN w ON w.src = r.node GROUP BY w.dst),
r48 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r47 r JOIN w ON w.src = r.node GROUP BY w.dst),
r49 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r48 r JOIN w ON w.src = r.node GROUP BY w.dst),
r50 AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank FROM r49 r JOIN w ON w.src = r.node GROUP BY w.dst)
SELECT position::INTEGER AS position, node, rank FROM (SELECT node, rank, row_number() OVER (ORDER BY round(rank, (8 - floor(log10(abs(rank))))::INTEGER) DESC, node) AS position FROM r50) WHERE position <= 100
