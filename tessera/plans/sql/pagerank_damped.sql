-- Ten damped rounds over distinct links, unrolled.
WITH e AS (SELECT src, dst, 1 AS mult FROM links WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst),
d AS (SELECT src, sum(mult) AS outdeg FROM e GROUP BY src),
w AS (SELECT e.src, e.dst, e.mult / d.outdeg AS share FROM e JOIN d ON d.src = e.src),
r0 AS (SELECT src AS node, 1.0::DOUBLE AS rank FROM d),
r1 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM r0 r JOIN w ON w.src = r.node GROUP BY w.dst),
r2 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM r1 r JOIN w ON w.src = r.node GROUP BY w.dst),
r3 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM r2 r JOIN w ON w.src = r.node GROUP BY w.dst),
r4 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM r3 r JOIN w ON w.src = r.node GROUP BY w.dst),
r5 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM r4 r JOIN w ON w.src = r.node GROUP BY w.dst),
r6 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM r5 r JOIN w ON w.src = r.node GROUP BY w.dst),
r7 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM r6 r JOIN w ON w.src = r.node GROUP BY w.dst),
r8 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM r7 r JOIN w ON w.src = r.node GROUP BY w.dst),
r9 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM r8 r JOIN w ON w.src = r.node GROUP BY w.dst),
r10 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM r9 r JOIN w ON w.src = r.node GROUP BY w.dst)
SELECT node, rank FROM r10
