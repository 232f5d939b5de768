"""Individual report pipeline steps, exposed as queries to inspect or reuse their output."""
