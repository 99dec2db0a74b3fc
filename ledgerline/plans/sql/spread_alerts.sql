-- over snapshots
SELECT o.*, t.threshold FROM obs o JOIN (VALUES (1.0::DOUBLE), (0.5::DOUBLE), (0.1::DOUBLE)) t(threshold) ON o.spread > t.threshold
