"""End-to-end jobs built from the operators, and the retail recipe that configures them."""
