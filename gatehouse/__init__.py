"""Quality-gated analytics on Spark for the weekly CSV deliveries of a clinic network."""

__version__ = "0.1.0"
