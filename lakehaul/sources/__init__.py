"""Read relational tables over JDBC, in parallel and without overloading the database."""
