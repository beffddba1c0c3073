"""Privacy jobs for panel users: anonymized releases and retention policy enforcement."""
