"""The seven sales warehouse tables and the jobs that build and refresh them."""
