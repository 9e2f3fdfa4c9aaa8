"""End-to-end jobs that read a folder of tables and run one configured plan."""
