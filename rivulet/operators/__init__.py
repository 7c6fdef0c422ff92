"""DataFrame operators. Each takes and returns a DataFrame and works the same
on batch input; stream forms live in ``rivulet.streaming``."""
