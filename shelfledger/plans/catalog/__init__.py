"""The manually maintained catalogue: daily snapshots, version history and relisted variants."""
