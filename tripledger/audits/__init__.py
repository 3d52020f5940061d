"""Data quality audits per layer: late-arriving data, cleaning losses and warehouse contents."""
