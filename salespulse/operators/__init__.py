"""DataFrame -> DataFrame operators of the weekly report and its companion jobs."""
