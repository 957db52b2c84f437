SELECT * FROM dq_load_volume_anomalies WHERE status IN ('MISSING', 'LOW', 'HIGH')
