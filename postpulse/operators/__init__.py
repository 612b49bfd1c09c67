"""DataFrame-to-DataFrame operators. They do no I/O, so batch jobs and streaming
micro-batches share them."""
