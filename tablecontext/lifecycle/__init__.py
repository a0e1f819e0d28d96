"""Model lifecycle from labelled data to serving: register, deploy, publish, attach to an agent, validate."""
