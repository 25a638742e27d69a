SELECT * FROM visit_target
