"""MLlib models trained on the event feeds."""
