SELECT * FROM delivery_milestones
