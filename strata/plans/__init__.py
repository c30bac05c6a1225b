"""Jobs that orchestrate operators on a lake, enforcing stage order and run conditions."""
