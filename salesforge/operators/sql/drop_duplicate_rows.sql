SELECT DISTINCT * FROM txn_bronze
