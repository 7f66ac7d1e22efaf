"""Transit service analytics for vehicles, arrivals, alerts, networks and locations."""
