"""DataFrame-to-DataFrame operators: staging, the member dimension, the login
fact, the volume gate, analytics and page extraction."""
