"""Feed loads, lead reports, audits and analytics as DataFrame plans."""
