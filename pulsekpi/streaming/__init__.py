"""The one-second streaming KPI job and the key-value publisher."""
